"""Given names by script and gender, by which persons are found in texts.

Names that mostly are something else in texts, such as Will, May or Paris, are left out.
"""

from __future__ import annotations

KNOWN_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adele Adriana Agata Agnes Agnieszka Aicha Aisha Alba Aleksandra Alejandra Alessandra Alessia Alexandra Alexandria Alexis Alice Alicia Alina Alison
        Allison Alma Alyssa Amalia Amanda Amber Amelia Amélie Amina Amira Amy Ana Anastasia Andrea Angela Angelica Angelika Angelina Anika Anita Anja Anke Ann Anna
        Annabelle Anne Annette Annie Annika Antje Antonia Anya Aria Ariana Arlette Ashley Astrid Audrey Aurora Aurélie Ava Ayşe Barbara Beata Beate Beatrice Beatriz Bella
        Bernadette Bertha Beth Bettina Betty Beverly Bianca Birgit Blanca Bożena Brenda Brianna Bridget Brigitte Brittany Brooke Camila Camilla Camille Cara Carina Carla
        Carmen Carol Carole Carolin Caroline Carolyn Carrie Cassandra Catarina Catherine Cathy Cecilia Chantal Charlotte Chelsea Cheryl Chiara Chloe Chloé Christa Christiane
        Christina Christine Claire Clara Claudia Colette Concepción Connie Consuelo Corinna Corinne Courtney Cristina Cynthia Céline Dagmar Daniela Danielle Daria Debbie
        Deborah Debra Deepika Delphine Denise Diana Diane Dolores Dominique Donna Dora Doris Dorota Dorothy Dörte Edith Eileen Elaine Eleanor Elena Eleni Eliana Elisa
        Elisabeth Elise Eliza Elizabeth Elke Ella Ellen Ellie Elsa Elsie Elvira Emilia Emilie Emily Emma Emmanuelle Erica Erika Erin Esmeralda Esperanza Esra Estelle Esther
        Eugenia Eva Eve Evelyn Ewa Fabienne Fatima Fatma Federica Felicia Fernanda Fiona Flora Frances Francesca Francisca Franziska Françoise Frida Frieda Friederike
        Gabriela Gabriele Gabriella Gabrielle Gail Geneviève Gerda Gertrud Ginevra Giorgia Giovanna Gisela Giulia Gloria Grace Greta Gudrun Guadalupe Gwendolyn Hanna Hannah
        Hannelore Hatice Hazel Heather Heidi Heike Helen Helena Helene Helga Henrietta Hilda Hildegard Hélène Ida Ilse Imane Ines Inga Inge Ingrid Inmaculada Inès Irene Irina
        Iris Irma Isabel Isabella Isabelle Ivana Jacqueline Jade Jadwiga Jana Jane Janet Janice Janina Jasmin Jasmine Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill
        Joan Joanna Joanne Jocelyn Johanna Jolanta Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julianna Julie Juliette Justine Jutta Karen Karin Karina Karla
        Karolina Katarina Katarzyna Kate Katharina Katharine Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kayla Kelly Kerstin Khadija Kim Kimberly Kira Kirsten Klara
        Krystyna Kristen Kristin Kristina Lara Larissa Latoya Laura Lauren Laurence Layla Lea Leah Leila Lena Leonie Leonor Leslie Leticia Lidia Lieselotte Lilian Lillian Lily
        Linda Lindsay Lisa Liv Liz Lola Lorena Loretta Lori Louisa Louise Lourdes Lucia Luciana Lucie Lucy Lucía Luisa Luise Luna Lydia Lynn Léa Mackenzie Madeleine Madeline
        Madison Magda Magdalena Maggie Maja Malgorzata Małgorzata Mandy Manuela Marcela Margaret Margarete Margarita Margaux Margot Marguerite Maria Mariam Mariana Marianne
        Marie Marina Marion Marisa Marisol Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde Maureen María Megan Melanie Melissa Mercedes Meredith Merve Mia
        Michaela Michele Michelle Mila Mildred Milena Mina Miranda Miriam Misty Mona Monica Monika Monique Montserrat Mónica Nadia Nadine Nancy Naomi Natalia Natalie Natascha
        Natasha Nathalie Neha Nicola Nicole Nina Noelia Noemi Nora Norma Nour Nuria Olga Olivia Ornella Paloma Pamela Paola Patricia Paula Paulina Pauline Peggy Penelope Petra
        Petronella Phyllis Pia Pilar Pooja Priscilla Priya Rachel Ramona Rebecca Regina Renata Renate Renée Rita Roberta Rocío Romy Rosa Rosalie Rosario Rose Rosemarie
        Rosemary Roxane Ruth Sabine Sabrina Sally Salma Samantha Sandra Sandrine Sara Sarah Saskia Savannah Scarlett Selena Selma Serena Shannon Sharon Sheila Shirley Shreya
        Sibylle Sigrid Silke Silvia Simone Sofia Sofie Sofía Solange Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Sue Susan Susana Susanne Suzanne Svenja Svetlana
        Swetlana Sybille Sylvia Sylvie Tamara Tammy Tania Tanja Tanya Tara Tatiana Teresa Thea Theresa Thérèse Tiffany Tina Tracy Ulrike Ursula Ute Valentina Valeria Valerie
        Valérie Vanessa Vera Verena Verónica Veronica Veronika Victoria Viktoria Viola Violet Virginie Vivian Viviane Wanda Wendy Wiebke Wilhelmina Ximena Yasmin Yasmine
        Yolanda Yvonne Zahra Zeynep Zoe Zofia Zoé Ángela Élise Élodie Émilie""".split(),
    ("latin", "m"): """
        Aaron Abdul Abdullah Abel Abraham Achim Adam Adan Adolfo Adrian Adrien Agustín Ahmad Ahmed Ahmet Aidan Alain Alan Albert Alberto Aldo Alejandro Aleksander Alessandro
        Alex Alexander Alexandre Alexei Alexis Alfonso Alfred Alfredo Ali Allan Allen Alvaro Álvaro Amir Amit Anders Andre Andreas Andrei Andres Andrew Andrzej André Andrés
        Andy Angelo Anthony Antoine Anton Antonio António Ariel Armando Arnaud Arnold Arthur Artur Arturo Arun Axel Barry Bartosz Bastian Baptiste Ben Benedikt Benjamin Benoît
        Bernard Bernardo Bernd Bernhard Bert Bilal Bill Björn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Burak Byron Caleb Calvin Cameron
        Carl Carlo Carlos Carsten Cedric Cesar César Charles Charlie Christian Christoph Christophe Christopher Claude Claudio Claus Clemens Clément Colin Connor Constantin
        Corey Craig Cristian Curtis Cyril Cédric Damian Damien Dan Daniel Daniele Danny Darren Dave David Davide Dennis Derek Dermot Detlef Didier Diego Dieter Dietmar Dietrich
        Dimitri Dirk Dmitri Dominic Dominik Don Donald Douglas Duncan Dustin Dylan Earl Eberhard Eddie Edgar Edmund Eduardo Edward Edwin Eli Elias Elijah Elliot Emanuel Emil
        Emiliano Emilio Emmanuel Emre Enrico Enrique Enzo Eric Erich Erik Ernest Ernesto Ernst Ethan Etienne Eugen Eugene Evan Fabian Fabien Fabio Fabrice Federico Felipe Felix
        Ferdinand Fernando Filip Filippo Finn Florian Francesco Francis Francisco Franck Franco Frank Franz François Fred Frederick Frederik Friedrich Fritz Frédéric Félix
        Gabriel Gareth Gary Gavin Geoffrey Georg George Georges Gerald Gerard Gerardo Gerd Gerhard Gert Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon
        Graham Greg Gregor Gregory Grzegorz Guido Guillaume Guillermo Gustav Gustavo Guy Günter Günther Hamza Hannes Hans Harald Harold Harry Hartmut Harvey Hassan Hector Heiko
        Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hernán Holger Horst Howard Hubert Hugh Hugo Humberto Hussein Héctor Ian Ibrahim Ignacio Igor
        Ingo Isaac Isaiah Ismael Ivan Iván Jack Jackson Jacob Jacques Jaime Jake Jakob Jakub James Jamie Jan Jared Jason Javier Jay Jeff Jeffrey Jens Jeremy Jerome Jerry Jerzy
        Jesse Jesús Jim Jimmy Joachim Joe Joel Joey Johan Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jordi Jorge Joris Jose Josef Joseph Joshua José João Juan Julian
        Julien Julio Juri Justin Jérôme Jörg Jürgen Kai Kamal Kamil Karim Karl Karsten Keith Ken Kenneth Kent Kevin Khaled Klaus Knut Konrad Konstantin Krzysztof Kurt Kyle Lars
        Larry Laurent Lawrence Lee Leo Leon Leonard Leonardo Leopold Leroy Levi Lewis Liam Logan Lorenz Lorenzo Lothar Lou Louis Loïc Luc Luca Lucas Luciano Ludwig Luigi Luis
        Luka Lukas Luke Lutz Maciej Magnus Mahmoud Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek Mariano Mario Marius Mark Marko Markus Martin
        Marvin Massimo Mateo Mateusz Mathias Mathieu Mathis Matt Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Michael Michal Michał Michel Miguel
        Mikael Mike Mikhail Milan Mitchell Mohamed Mohammad Mohammed Moritz Moses Muhammad Murat Mustafa Nathan Nathaniel Neil Nicholas Nick Nico Nicolas Nicolás Niels Nigel
        Nikhil Niklas Nikolai Nikolaus Nils Noah Noel Norbert Norman Olaf Ole Oleg Oliver Olivier Omar Oscar Oskar Óscar Otto Owen Pablo Paolo Pascal Patrice Patrick Paul Paulo
        Pavel Pawel Paweł Pedro Per Peter Phil Philip Philipp Philippe Phillip Pierre Pietro Piotr Quentin Rafael Raghav Rahul Rainer Raj Rajesh Ralf Ralph Ramon Ramón Randall
        Randy Raphael Rashid Raul Ravi Ray Raymond Raúl Reinhard Remy René Ricardo Riccardo Richard Rick Rob Robert Roberto Robin Rodrigo Roger Rohan Roland Rolf Roman Ron Ronald
        Ross Roy Ruben Rubén Rudolf Russell Ryan Rémi Said Salvador Salvatore Sam Samir Samuel Sandro Sanjay Santiago Scott Sean Sebastian Sebastián Sebastien Serge Sergei Sergey
        Sergio Seth Shane Shaun Shawn Siegfried Simon Stan Stanisław Stanley Stefan Stefano Steffen Stephan Stephen Steve Steven Stewart Stuart Sunil Sven Sylvain Sébastien Ted
        Terence Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tim Timo Timothy Tobias Todd Tom Tomas Tomasz Tommy Tomás Tony Torsten Travis Trevor Tristan Tyler
        Udo Ulrich Uwe Valentin Vicente Victor Vijay Viktor Vincent Vincenzo Vladimir Volker Víctor Walter Warren Wayne Werner Wesley Wilfried Wilhelm William Willy Wojciech
        Wolfgang Xavier Yann Yannick Yousef Youssef Yusuf Yves Zachary Étienne""".split(),
    ("cyrillic", "f"): """
        Агата Аделина Алевтина Александра Алина Алиса Алла Алёна Алена Альбина Амина Анастасия Ангелина Анжела Анжелика Анна Антонина Анфиса Арина Валентина Валерия Варвара
        Василиса Вера Вероника Виктория Виолетта Галина Дана Дарина Дарья Диана Дина Евгения Евдокия Ева Екатерина Елена Елизавета Жанна Зинаида Зоя Инга Инна Ирина Камилла Карина
        Кира Клавдия Кристина Ксения Лариса Леся Лидия Лилия Любовь Людмила Майя Маргарита Марина Мария Марта Марьяна Милана Надежда Наталия Наталья Нелли Нина Оксана Олеся
        Ольга Полина Раиса Регина Римма Светлана Снежана София Софья Таисия Тамара Татьяна Ульяна Элина Эльвира Эмилия Юлия Яна Ярослава""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артур Артём Артем Богдан Борис Вадим Валентин Валерий Василий Вениамин Виктор Виталий Владимир Владислав Всеволод
        Вячеслав Геннадий Георгий Герман Глеб Григорий Давид Даниил Данила Демьян Денис Дмитрий Евгений Егор Захар Иван Игнат Игорь Илья Иосиф Кирилл Константин Лев Леонид Макар
        Максим Марат Марк Матвей Михаил Никита Николай Олег Павел Пётр Петр Платон Прохор Ринат Родион Роман Ростислав Руслан Рустам Савелий Святослав Семён Семен Сергей
        Станислав Степан Тарас Тимофей Тимур Тихон Фёдор Федор Филипп Эдуард Эльдар Юрий Яков Ян Ярослав""".split(),
}


def any_of(words: set[str]) -> str:
    """A regular expression for any of ``words``; shared beginnings are written once, so that a search reads a place once."""
    rest: dict[str, set[str]] = {}
    for word in words - {""}:
        rest.setdefault(word[0], set()).add(word[1:])
    options = "|".join(first + (any_of(ends) if ends != {""} else "") for first, ends in sorted(rest.items()))
    return f"(?:{options})" + ("?" if "" in words else "")
