"""Data quality audits that find issues in incoming and stored trips and trace their source."""
