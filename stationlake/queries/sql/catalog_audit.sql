with records as (
    select *,
           count(id) over (partition by id) as n_records,
           start is not null and "end" is not null as covered,
           record_no in (select record_no from ${coverage_periods}) as has_period
    from ${flat_records}
),
findings as (
    select record_no, id, unnest([
        case when id is null then 'null_id' end,
        case when n_records > 1 then 'repeated_id' end,
        case when not covered then 'no_coverage' when not has_period then 'bad_coverage' end,
        case when (abs(latitude) <= 90 and abs(longitude) <= 180) is not true then 'bad_position' end,
        case when trim(coalesce(english_name, ''), ' ') = '' then 'no_name' end,
        case when length(english_name) > 256 then 'long_name' end,
        case when not regexp_full_match(coalesce(country, ''), '[A-Z][A-Z]') then 'bad_country' end
    ]) as problem
    from records
)
select * from findings where problem is not null
