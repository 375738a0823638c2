SELECT source, call_no, house_number, street FROM normalized_calls
