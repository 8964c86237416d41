"""Plain-SQL statements of what each table and report computes.

Each ``<name>.sql`` file beside this module states one table or report as a
single SELECT over the raw tables and staged loans and customers (registered as
views under their own names). They serve as an independent statement of the rules for testing the
DataFrame plans on another engine.

A first-line comment ``-- uses: a, b, c=d(x->y; u->v)`` names the tables the
statement reads, in dependency order; ``sql_for`` prefixes them as CTEs. The
tables without a statement of their own are read as views. The form ``c=d(x->y)`` defines ``c`` as statement ``d`` reading ``y`` wherever
``d`` reads ``x`` (for example staging applied to the update tables).
``{region:COL}`` expands to the region rule applied to COL, and ``{name}``
placeholders are filled from keyword arguments.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
_REGION = re.compile(r"\{region:([A-Za-z_][A-Za-z_0-9.]*)\}")
_ALIAS = re.compile(r"^(\w+)=(\w+)\((.*)\)$")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _body(name: str, params: dict, swaps: dict[str, str] | None = None) -> str:
    text = _text(name)
    region = _text("region_of_state").split("\n", 1)[1].strip()
    text = _REGION.sub(lambda m: "(" + region.replace("{state}", m.group(1)) + ")", text)
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    for old, new in (swaps or {}).items():
        body = re.sub(rf"\b{old}\b", new, body)
    return body


def _split_uses(spec: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in spec:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


def uses(name: str) -> list[str]:
    match = _USES.search(_text(name))
    return _split_uses(match.group(1)) if match else []


def _cte(dep: str, params: dict) -> tuple[str, str]:
    match = _ALIAS.match(dep)
    if not match:
        return dep, _body(dep, params)
    alias, base, swap_text = match.groups()
    swaps = {}
    for pair in swap_text.split(";"):
        old, new = (p.strip() for p in pair.split("->"))
        swaps[old] = new
    return alias, _body(base, params, swaps)


def sql_for(name: str, **params) -> str:
    """A standalone SELECT for ``name`` over the raw-table views."""
    deps = [d for d in uses(name) if _ALIAS.match(d) or resources.files(__package__).joinpath(f"{d}.sql").is_file()]
    body = _body(name, params)
    if not deps:
        return body
    ctes = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in (_cte(d, params) for d in deps))
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
