"""Dashboard reports. Most accept any `TableSource`: a published release or a data folder."""
