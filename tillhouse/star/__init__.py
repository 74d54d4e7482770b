"""Transform raw invoice lines into the star schema: cleaning, dimensions and facts."""
