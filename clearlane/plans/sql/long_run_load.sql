pow(avg(severity), 2) * ln(1 + count(*))
