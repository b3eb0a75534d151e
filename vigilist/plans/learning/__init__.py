"""Machine learning jobs: hit scoring, false-hit clustering, entity resolution and transliteration."""
