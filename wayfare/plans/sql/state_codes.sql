SELECT code, state FROM state_codes
