SELECT 'observations' AS table_name, count(*) AS row_count FROM observations
UNION ALL SELECT 'observation_lines', count(*) FROM observation_lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'observation_feed', count(*) FROM observation_feed
UNION ALL SELECT 'daily_weather', count(*) FROM daily_weather
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'element_catalog', count(*) FROM element_catalog
