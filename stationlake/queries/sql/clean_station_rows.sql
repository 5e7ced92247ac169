select * replace (
    nullif(regexp_replace(id, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as id,
    nullif(regexp_replace(english_name, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as english_name,
    nullif(regexp_replace(country, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as country,
    nullif(regexp_replace(region, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as region,
    nullif(regexp_replace(timezone, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as timezone,
    nullif(regexp_replace(start, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as start,
    nullif(regexp_replace("end", '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') as "end"
)
from ${filter_covered}
