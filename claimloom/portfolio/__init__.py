"""Management reports on the claims portfolio: drill-downs, trends and drivers of delay."""
