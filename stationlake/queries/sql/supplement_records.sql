select records.*, published_at
from ${scan_catalog_documents} as records join catalog_documents using (file_name)
where id is not null
