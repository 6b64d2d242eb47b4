SELECT * FROM labelled_ratings
