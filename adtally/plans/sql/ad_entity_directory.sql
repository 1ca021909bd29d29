-- Each entity's latest name and parent.
-- uses: entity_sightings
SELECT network, level, entity_id,
  first(name ORDER BY stats_day DESC, name DESC) FILTER (name IS NOT NULL) AS name,
  first(parent_id ORDER BY stats_day DESC, parent_id DESC) FILTER (parent_id IS NOT NULL) AS parent_id,
  count(DISTINCT name) AS name_count, min(stats_day) AS first_day, max(stats_day) AS last_day
FROM entity_sightings
GROUP BY ALL
