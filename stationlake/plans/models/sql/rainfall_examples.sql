-- Clean records under the names that the fit expects, with their side of the 80 to 20 split.
SELECT row_id, station_id, year(obs_date)::INT AS year, rain_tomorrow_binary,
       avg_temp AS x1, avg_humidity AS x2, avg_wind_speed AS x3, rainfall AS y,
       if(('0x' || md5('42:' || row_id)[:8])::BIGINT >= 0.8 * 4294967296, 'test', 'train') AS split
FROM (${clean_records})
