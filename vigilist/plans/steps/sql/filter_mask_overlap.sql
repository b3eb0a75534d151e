-- uses: config_lookup
SELECT * FROM feed_names WHERE strength_bits IN (SELECT strength_bits FROM config_lookup WHERE selected)
