SELECT slice_name, ClienteKey, slice_date, amount, target FROM slice_rows WHERE ano >= 2023
