SELECT seq, x FROM int_values WHERE x % 3 = 0
