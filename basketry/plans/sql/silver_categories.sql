select category_id, category_name from categories
