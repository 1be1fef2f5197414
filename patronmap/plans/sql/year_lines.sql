SELECT * FROM judged_lines WHERE source = 'year'
