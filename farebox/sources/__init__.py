"""Reading delivered files from a landing folder, and the loaded tables of a data folder."""
