SELECT * EXCLUDE (total, fare, miles) FROM exact_trips
