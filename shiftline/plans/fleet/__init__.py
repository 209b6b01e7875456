"""Fleet activity and earnings analyses."""
