"""Writers for output tables and text logs. Failed writes raise an exception."""
