select *, 'key' as rule from readings
where (station_id is not null and year between 1 and 9999 and month between 1 and 12) is not true
union all select *, 'temperature' from readings where least(tavg, tmin, tmax) < -90 or greatest(tavg, tmin, tmax) > 60
union all select *, 'order' from readings where tmin > tavg or tavg > tmax or tmin > tmax
union all select *, 'prcp' from readings where prcp not between 0 and 10000
union all select *, 'wspd' from readings where wspd not between 0 and 200
union all select *, 'pres' from readings where pres not between 850 and 1100
union all select *, 'tsun' from readings where tsun not between 0 and 44640
