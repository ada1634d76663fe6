SELECT geography_key, country, region FROM dim_geography ORDER BY region, upper(country)
