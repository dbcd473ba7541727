SELECT seq, x FROM int_values ORDER BY seq OFFSET 10
