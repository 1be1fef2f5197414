SELECT * EXCLUDE (scope, qualifies) FROM scoped_features WHERE scope = 'year' AND qualifies
