SELECT row_id, [x1, x2, x3] AS features, y AS rainfall, split FROM (${rainfall_examples})
