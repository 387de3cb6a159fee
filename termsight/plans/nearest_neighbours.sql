SELECT contact_id, rank, neighbour_id, distance FROM {{_nearest_neighbours}}
