-- Region of a two-letter state code (used as a macro: {state} is replaced).
CASE WHEN {state} IN ('CA', 'OR', 'WA', 'NV', 'AZ', 'HI', 'AK') THEN 'WEST'
     WHEN {state} IN ('TX', 'OK', 'AR', 'LA', 'MS', 'AL', 'TN', 'KY', 'WV', 'VA', 'NC', 'SC', 'GA', 'FL') THEN 'SOUTH'
     WHEN {state} IN ('NY', 'NJ', 'PA', 'CT', 'RI', 'MA', 'VT', 'NH', 'ME', 'DE', 'MD', 'DC') THEN 'NORTHEAST'
     WHEN {state} IN ('OH', 'MI', 'IN', 'IL', 'WI', 'MN', 'IA', 'MO', 'ND', 'SD', 'NE', 'KS') THEN 'MIDWEST'
     WHEN {state} IN ('CO', 'UT', 'ID', 'MT', 'WY', 'NM') THEN 'MOUNTAIN'
     ELSE 'OTHER' END
