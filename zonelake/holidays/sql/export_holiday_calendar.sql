SELECT nullif(COLUMNS(*), '') FROM union_holidays
