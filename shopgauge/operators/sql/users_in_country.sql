FROM shop_users WHERE country = 'US'
