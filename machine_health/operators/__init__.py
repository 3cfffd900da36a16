"""DataFrame -> DataFrame operators over readings and messages."""
