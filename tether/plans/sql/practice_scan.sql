SELECT id, location FROM user_practice
