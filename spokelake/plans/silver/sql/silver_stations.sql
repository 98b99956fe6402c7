SELECT station_id, station_name, name_variants, lat, lng, departures, arrivals FROM stations
