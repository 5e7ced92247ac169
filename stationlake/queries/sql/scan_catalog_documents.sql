with bodies as (
    select file_name, try_cast(body as json) as body from catalog_documents
),
documents as (
    select file_name, case json_type(body) when 'ARRAY' then body -> '$[*]' when 'OBJECT' then [body] end as records
    from bodies
),
records as (
    select file_name, generate_subscripts(records, 1)::int as position, unnest(records) as record from documents
),
allowed(paths, types) as (
    values (['id', 'name.en', 'country', 'region', 'timezone', 'inventory.daily.start', 'inventory.daily.end'],
            ['VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE']),
           (['name', 'location', 'inventory', 'inventory.daily'], ['OBJECT']),
           (['location.latitude', 'location.longitude'], ['BIGINT', 'UBIGINT', 'DOUBLE']),
           (['location.elevation'], ['BIGINT', 'UBIGINT'])
),
malformed as (
    select file_name from documents where records is null
    union
    select file_name
    from records, (select unnest(paths) as path, types from allowed)
    where json_type(record) is distinct from 'OBJECT'
       or not list_contains(types || ['NULL'], json_type(record, '$.' || path))
)
select file_name, position, 'ok' as status,
       record ->> '$.id' as id, record ->> '$.name.en' as english_name,
       record ->> '$.country' as country, record ->> '$.region' as region,
       try_cast(record ->> '$.location.latitude' as double) as latitude,
       try_cast(record ->> '$.location.longitude' as double) as longitude,
       try_cast(record ->> '$.location.elevation' as bigint) as elevation,
       record ->> '$.timezone' as timezone,
       record ->> '$.inventory.daily.start' as start, record ->> '$.inventory.daily.end' as "end"
from records anti join malformed using (file_name)
union all by name
select file_name, 0 as position, 'malformed' as status from malformed
