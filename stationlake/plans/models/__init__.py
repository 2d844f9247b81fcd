"""Models of rainfall and temperature."""
