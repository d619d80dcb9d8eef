"""Main text extraction for web pages using a graphical model over the DOM tree."""
