select id from ${filter_covered}
