SELECT activity, tot_s, tot_m::DOUBLE AS tot_m, win_m::DOUBLE AS win_m, cat, weight, cat2
FROM voted_windows WHERE measure = 'dist_m'
