SELECT image_id, level, n, cum_n FROM grey_levels
