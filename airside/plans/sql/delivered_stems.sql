SELECT kind, arrival_no, place, stem FROM delivered_words JOIN stem_vocabulary USING (word)
