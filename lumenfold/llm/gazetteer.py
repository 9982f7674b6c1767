"""Names, places and context words that hint at personal data made of letters alone, in English, German, French and Spanish."""

from __future__ import annotations

# Given names that are no everyday words at the beginning of a sentence.
GIVEN_NAMES = frozenset(
    """
    Aaron Abigail Adam Adrian Agnes Ahmed Aisha Alan Albert Alejandra Alejandro Alexander Alexandra Alfred Ali Alice Alicia Amanda Amelia
    Amy Ana Andrea Andreas Andrew Andrés Angela Anita Anja Anke Ann Anna Anne Annette Anthony Antoine Antonio Arthur Astrid Barbara
    Beatrice Beatriz Benjamin Bernard Bernd Bernhard Betty Birgit Brandon Brian Brigitte Bruno Camille Carla Carlos Carmen Carol Caroline
    Catherine Cécile Charles Charlotte Chloé Christian Christina Christine Christoph Christopher Claire Clara Claudia Claudine Claus
    Cristina Cynthia Daniel Daniela David Deborah Dennis Diana Diego Dieter Dirk Donald Donna Dorothy Douglas Edward Elena Elisabeth
    Elizabeth Élodie Emilia Emily Emma Emmanuel Enrique Eric Erik Esther Eva Evelyn Fatima Felipe Felix Fernando Florian François
    Françoise Frank Franz Friedrich Fritz Gabriel Gabriela Gary George Georg Gérard Gerhard Gisela Gloria Gonzalo Greta Guillaume Günter
    Hannah Hans Harold Heather Heidi Heike Heinrich Heinz Helen Helga Helmut Henri Henry Herbert Holger Hugo Ibrahim Ignacio Ingrid Irene
    Isabel Isabella Isabelle Jacob Jacqueline Jacques James Jan Jane Janet Jason Javier Jean Jeffrey Jennifer Jens Jeremy Jessica Joachim
    Joan Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua Joyce Juan Juana Judith Julia Julie Julien Jürgen Justin Karen Karin
    Karl Katharina Kathleen Katrin Keith Kelly Kenneth Kevin Kimberly Klaus Larissa Larry Laura Lauren Laurent Léa Lena Leon Leonie Linda
    Lisa Lorenzo Louis Louise Lucas Lucía Ludwig Luis Luisa Lukas Manfred Manon Manuel Manuela Marc Marcel Marco Marcos Margaret Margarita
    María Maria Marie Marina Mario Marion Markus Marta Martha Martin Martina Martine Mary Mathieu Matthew Matthias Maximilian Megan Melanie
    Melissa Mercedes Michael Michel Michelle Miguel Mohamed Mohammed Monika Monique Muhammad Nadine Nancy Natalia Natalie Nathalie Nathan
    Nicholas Nicolas Nicole Nina Olga Oliver Olivia Olivier Pablo Pamela Pascal Patricia Patrick Paul Paula Pauline Pedro Peter Petra
    Philip Philippe Pierre Pilar Rachel Rafael Rainer Ralf Ralph Ramón Raúl Raymond Rebecca Renate René Ricardo Richard Robert Roberto
    Roger Roland Ronald Rosa Russell Ruth Ryan Sabine Samantha Samuel Sandra Sara Sarah Scott Sean Sebastian Sergio Sharon Silvia Simon
    Simone Sofía Sofia Sophia Sophie Stefan Stefanie Stéphane Stephanie Stephen Steven Susan Susanne Sylvie Tanja Teresa Theresa Thierry
    Thomas Thorsten Timothy Tobias Ulrich Ursula Uwe Valentina Valérie Vanessa Véronique Victoria Vincent Virginia Walter Werner Wilhelm
    William Wolfgang Xavier Yolanda Yves Yvonne
    """.split()
)
PLACES = frozenset(
    """
    Amsterdam Athens Atlanta Augsburg Barcelona Basel Berlin Bern Bilbao Birmingham Bogotá Bonn Bordeaux Boston Bremen Bristol Brussels
    Bruxelles Budapest Cambridge Chicago Córdoba Dallas Denver Detroit Dortmund Dresden Dublin Düsseldorf Edinburgh Essen Frankfurt Geneva
    Genève Glasgow Granada Hamburg Hannover Houston Köln Lausanne Leeds Leipzig Lille Lima Lisbon Liverpool London Luzern Lyon Madrid Málaga
    Manchester Mannheim Marseille Melbourne Miami Milan Montpellier Montréal München Munich Nantes Nürnberg Oslo Oxford Paris Philadelphia
    Prague Rennes Rome Rotterdam Salzburg Seattle Sevilla Sheffield Strasbourg Stuttgart Sydney Toronto Toulouse Valencia Vienna Warsaw Wien
    Zaragoza Zürich
    """.split()
)
STREET_ENDS = frozenset("Street Avenue Road Lane Boulevard Drive Court Crescent Terrace St Ave Rd Blvd".split())
GERMAN_STREET_ENDS = ("straße", "strasse", "gasse", "allee", "platz", "weg")
# What follows a word such as "password" in ordinary sentences.
PLAIN_WORDS = frozenset(
    """
    about abgelaufen already also always and change changed correct encrypted erforderlich expired falsch for from hidden incorrect incorrecta
    incorrecte invalid kept leaked lost missing must necessary needed never none null only optional para please protected requerida required
    requis reset richtig safe secure sent should some stored string that their there this true false undefined ungültig unique unknown used
    valid what when with without wrong your
    """.split()
)
