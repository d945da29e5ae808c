select * from sellers where not (rating between 1 and 5) or isnan(rating)
