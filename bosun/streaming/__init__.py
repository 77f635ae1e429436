"""Jobs that follow the landed feeds as streams."""
