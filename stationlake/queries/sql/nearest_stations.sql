select * from ${place_distances} where rank <= 3
