"""Reports on the output tables: set-code usage, transaction lifecycle, rejections and memory usage."""
