SELECT seq, x FROM int_values WHERE x % 2 = 0
