SELECT code, mode FROM mode_codes
