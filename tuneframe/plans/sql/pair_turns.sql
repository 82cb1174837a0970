SELECT conv_id, turn, question, answer FROM turn_pairs
