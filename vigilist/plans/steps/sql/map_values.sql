SELECT entity_id, gender, MAP {'male': 'M', 'female': 'F'}[lower(rtrim(gender, ' '))] AS gender_code FROM feed_entities
