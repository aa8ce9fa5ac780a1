SELECT cicid, arrival_date, departure_date, filed_date, admitted_until FROM dated
