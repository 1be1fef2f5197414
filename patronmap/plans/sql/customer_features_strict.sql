SELECT * EXCLUDE (scope, qualifies) FROM scoped_features WHERE scope = 'strict year' AND qualifies
