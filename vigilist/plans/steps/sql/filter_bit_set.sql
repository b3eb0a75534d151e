SELECT * FROM feed_names WHERE name_bits & 1 = 1
