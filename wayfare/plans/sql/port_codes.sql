SELECT code, port FROM port_codes
