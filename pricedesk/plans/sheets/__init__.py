"""Jobs that process downloaded workbooks and archived sheets."""
