SELECT b.activity, b.tot_s, a.lat AS from_lat, a.lon AS from_lon, b.lat, b.lon, b.ele, b.hr, b.cad
FROM point_index a
JOIN point_index b ON a.activity = b.activity AND a.tot_s + 1 = b.tot_s
