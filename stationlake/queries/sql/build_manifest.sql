select distinct id, 'monthly/' || url_encode(id) || '.csv.gz' as url, id || '.csv.gz' as file_name
from ${filter_covered}
where id is not null
