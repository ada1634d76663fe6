SELECT geography_key, country, region FROM dim_geography
