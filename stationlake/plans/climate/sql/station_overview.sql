SELECT d.station_id, d.station_days, pearson, amplitude, tmax_trend, tmin_trend,
       (SELECT count(*) FROM (${heat_waves}) WHERE station_id = d.station_id) AS heat_waves,
       (SELECT count(*) FROM (${reporting_gaps}) WHERE station_id = d.station_id) AS gaps,
       (SELECT count(*) FROM (${stuck_sensor_runs}) WHERE station_id = d.station_id) AS stuck_runs,
       (SELECT count(*) FROM (${temperature_consistency_check}) WHERE station_id = d.station_id)
           AS inconsistent_days
FROM (${station_dependency}) d
LEFT JOIN (${seasonal_harmonic_fit}) USING (station_id)
LEFT JOIN (${station_warming_trend}) USING (station_id)
