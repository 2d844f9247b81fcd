SELECT station_id, obs_date, tmax, tmin, month, day_of_year FROM (${exact_days})
