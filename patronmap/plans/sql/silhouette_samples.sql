SELECT * EXCLUDE (model_name) FROM point_silhouettes WHERE model_name = 'map_05'
