-- uses: main_changes
SELECT action, action_code, count(*) AS changes FROM main_changes GROUP BY ALL
