select seller_id, seller_name, city, rating, joining_date from sellers
