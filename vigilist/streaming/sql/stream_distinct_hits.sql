SELECT DISTINCT * FROM screening_hits
