SELECT activity, point_time, dt_s, dist_m, rise_m, status FROM clock_steps
