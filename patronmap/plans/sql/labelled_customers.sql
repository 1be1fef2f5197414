SELECT * EXCLUDE (scope) FROM nearest_clusters WHERE scope = 'strict year'
